"""Jobs built from the operators: publish, ingest, backfill, reports, and analyses over a table folder."""
