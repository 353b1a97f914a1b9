SELECT member_id, full_name, email FROM members
