"""The weekly station report and the batch jobs that load its inputs, write it and rebuild it."""
