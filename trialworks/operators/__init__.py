"""``DataFrame -> DataFrame`` operators: cleaning, features, assignment, readout, quality."""
