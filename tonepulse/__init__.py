"""tonepulse: tone analytics for short social posts on Apache Spark.

Posts arrive as JSON messages on a bus (Kafka, or parquet dumps of bus
records offline). The library decodes and parses them, scores each text with
a word lexicon, labels it POSITIF, NEGATIF or NEUTRE, stores the labelled
posts idempotently by micro-batch, and computes the dashboard reports (shares,
per-topic breakdowns, a topic-by-label matrix, gap-filled timelines and the
latest-post feed) over the newest posts or over the full history.

Every step is a DataFrame or Structured Streaming operator; nothing collects
posts to the Spark driver.
"""

__version__ = "0.1.0"
