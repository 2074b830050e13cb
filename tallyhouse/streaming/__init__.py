"""Tables maintained by Structured Streaming, with support for late and out-of-order data."""
