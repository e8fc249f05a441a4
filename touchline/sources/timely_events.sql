SELECT * FROM ({{events}}) WHERE abs(ts::HUGEINT - arrived_ms) <= 3600000
