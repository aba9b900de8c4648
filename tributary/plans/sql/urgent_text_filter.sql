SELECT post_id, received_at, text FROM posts WHERE (contains(text, 'urgent') OR contains(text, 'need') OR contains(text, 'emergency') OR contains(text, 'required'))
