"""Plans: the load chain, the pipeline and ready-to-run jobs."""
