"""DataFrame transformations shared by the streaming jobs, batch jobs and reports."""
