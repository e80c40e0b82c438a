"""DataFrame -> DataFrame operators: cleaning, validation, ranking, summaries, text,
topics, payloads and job metrics."""
