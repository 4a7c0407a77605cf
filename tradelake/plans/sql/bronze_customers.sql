SELECT *, timezone('UTC', now()) AS ingested_at FROM customer_feed
