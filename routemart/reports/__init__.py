"""Reports on customers, sales, the sales force and the market, built on the warehouse."""
