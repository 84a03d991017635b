"""Generic, skew-tolerant DataFrame operators with no payroll-specific logic."""
