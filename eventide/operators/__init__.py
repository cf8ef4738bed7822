"""DataFrame-to-DataFrame operators. They start no queries and collect
nothing, so each works on a batch table and, where Spark allows, on a stream."""
