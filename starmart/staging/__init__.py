"""The staging area: copies of the sales tables with standardised names, addresses and emails."""
