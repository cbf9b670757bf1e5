-- uses: role_successors
SELECT * FROM role_successors
