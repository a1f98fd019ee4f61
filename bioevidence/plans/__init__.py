"""End-to-end jobs, one function of (session, folder of landed tables) per result."""
