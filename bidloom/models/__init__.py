"""Statistical models of ad inventory. Data is aggregated in Spark; only fixed-size parameters reach the driver."""
