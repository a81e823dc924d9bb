"""Writers: the event table, quarantines, topic records and CSV reports."""
