"""Reports on operations, accounts, exchange rates and turnover."""
