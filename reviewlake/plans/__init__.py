"""The bronze-to-gold pipeline: its storage layers, the restartable run and a job for each step."""
