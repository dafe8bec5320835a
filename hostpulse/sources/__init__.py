"""Readers for every input dialect: the CSV sample log, wire datagrams, the
JSON-lines archive and the two published view layouts."""
