"""Reading landed tables and API answers, the history stores, and sinks."""
