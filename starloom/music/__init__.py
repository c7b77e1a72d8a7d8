"""Reports and estimates over a music service's play log and catalogue."""
