"""DataFrame transformations shared by reports and jobs."""
