"""Reading landed data and the stored warehouse; writing loaded batches."""
