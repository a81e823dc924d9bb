"""Readers: raw log files, the event table, the topic and the song catalogue."""
