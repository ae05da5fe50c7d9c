"""PySpark bronze, silver and gold layers for e-commerce event, payment and order feeds."""

__version__ = "0.2.0"
