"""End-to-end batch jobs that read a feed, update the tables and publish a single snapshot."""
