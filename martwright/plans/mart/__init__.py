"""The star schema: its dimensions and facts, and the jobs that rebuild or merge them."""
