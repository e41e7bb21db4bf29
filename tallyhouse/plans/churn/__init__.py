"""Bank customer churn analysis: who churns, and how they differ from retained customers."""
