"""Column-expression helpers: ids, time, request parameters and the protobuf codec."""
