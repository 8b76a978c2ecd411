"""Statistical models of payments and senders."""
