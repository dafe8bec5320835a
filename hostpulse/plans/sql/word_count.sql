-- Occurrences of every token split at runs of space, tab, newline, carriage return, form feed.
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM documents)
WHERE length(word) > 0
GROUP BY word
