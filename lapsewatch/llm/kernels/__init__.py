"""Array routines that the operators run inside tasks, each on a batch or block of bounded size."""
