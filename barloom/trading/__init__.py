"""Trading rules, accounts and performance metrics."""
