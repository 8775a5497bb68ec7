"""Data quality audits that detect problems in the inputs and measure their impact on the mart's metrics."""
