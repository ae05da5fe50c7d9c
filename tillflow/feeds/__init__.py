"""Message decoding, parsing and validation for each feed, shared by batch and streaming jobs."""
