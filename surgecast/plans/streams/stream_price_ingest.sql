SELECT * FROM ingest_price_responses
