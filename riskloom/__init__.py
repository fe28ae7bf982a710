"""Customer risk features, proxy labels and credit scores from payment data, on Spark."""

__version__ = "0.1.0"
