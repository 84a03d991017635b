"""Payroll business rules as DataFrame transformations, from spreadsheet cells to fact tables."""
