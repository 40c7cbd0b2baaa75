"""DataFrame-to-DataFrame operators of the usage job."""
