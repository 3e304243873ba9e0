"""Coverage analysis: how much of the fleet's container activity each runtime's fields capture."""
