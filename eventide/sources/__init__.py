"""Sources and sinks: topic records (Kafka or a topic-shaped Parquet folder),
landed JSON datasets and the catalog tables that name them."""
