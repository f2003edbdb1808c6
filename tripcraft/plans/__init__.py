"""End-to-end plans: reports over a folder of tables and jobs that read the
archive and write tables or CSV reports."""
