"""DataFrame operators: filters, counts, rankings, trends, catalogue joins and reach."""
