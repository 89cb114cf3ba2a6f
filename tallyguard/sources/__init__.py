"""Reading and writing topics: envelope records, transfer and alert codecs, sinks."""
