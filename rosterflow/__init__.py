"""Load monthly payroll spreadsheets into a dimensional model with history, using Apache Spark."""

__version__ = "0.3.0"
