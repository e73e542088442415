"""Reports on sales, prices, customers and site behaviour. Duplicates and refunds are included unless noted."""
