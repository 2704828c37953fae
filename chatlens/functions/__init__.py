"""Column builders shared by batch and streaming operators. None of them needs a shuffle."""
