"""Plans that read, write and orchestrate: the incremental load, its
variants, the warehouse's snapshot layout and the per-query jobs."""
