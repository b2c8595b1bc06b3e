"""Jobs that build and maintain the warehouse tables by orchestrating operators and writing their output."""
