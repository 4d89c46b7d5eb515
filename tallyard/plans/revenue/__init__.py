"""Monthly revenue reporting: ingestion, aggregation and customer value segmentation."""
