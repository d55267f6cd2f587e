"""DataFrame -> DataFrame building blocks of the recommendation workflow."""
