"""Jobs that apply operators to stored tables, with progress tracking, logging and safe restarts."""
