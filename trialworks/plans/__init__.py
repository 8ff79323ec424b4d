"""Jobs: operators chained over the input tables, one function per report or task."""
