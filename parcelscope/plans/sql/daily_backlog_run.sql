{{backlog_publish}}
