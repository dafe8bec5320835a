"""Writers: the CSV sample log, versioned view stores and published exports."""
