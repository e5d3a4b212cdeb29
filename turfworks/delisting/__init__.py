"""Delist a national account by reassigning its sites to the local territories."""
