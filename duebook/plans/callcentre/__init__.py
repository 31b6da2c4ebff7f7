"""The call centre's outbound call list of applicants and leads."""
