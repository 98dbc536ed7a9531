SELECT message_id, is_valid, errors FROM ${_checked_messages}
