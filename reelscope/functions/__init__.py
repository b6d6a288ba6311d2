"""Column expressions shared by the jobs: time parsing, value cleaning,
record decoding and encoding, message parsing and the audience measures."""
