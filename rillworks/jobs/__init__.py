"""File-based batch jobs and a launcher for starting any job by name."""
