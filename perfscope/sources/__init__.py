"""Sources and sinks: packet capture files, the decoder and the stored tables."""
