"""Column expressions: text formatting, dates and geometry decoding."""
