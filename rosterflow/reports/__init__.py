"""Reports on payroll cost, headcount and careers."""
