"""Job market analytics on vacancies, employers, areas and industries."""
