"""Loan validation, monthly repayment schedules and loan book cash flow."""
