"""Banking analytics on Spark: fraud risk, campaign eligibility, regulatory metrics and fraud scoring."""

__version__ = "0.1.0"
