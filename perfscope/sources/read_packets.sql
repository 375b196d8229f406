-- read_packets: reference result in DuckDB SQL over the stored tables.
SELECT payload, received_at FROM packets
